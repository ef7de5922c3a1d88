"""CLI entry point for the corpus jobs: ``python -m termbook.llm <job> --data-dir <folder>``."""

from termbook.cli import main
from termbook.llm import queries

JOBS = (
    queries.language_id,
    queries.line_quality,
    queries.near_duplicates,
    queries.repeated_spans,
    queries.secret_scan,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.training_shards,
    queries.nearest_neighbours,
)

if __name__ == "__main__":
    main(queries={job.__name__: job for job in JOBS})
