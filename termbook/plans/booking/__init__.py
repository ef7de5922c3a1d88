"""Order booking for a run date: renewals, add-ons, win-backs and new logos."""
