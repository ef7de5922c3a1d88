"""Licence and secret detection in text."""
