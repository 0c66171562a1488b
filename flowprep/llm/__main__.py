"""CLI entry point for the corpus jobs: ``python -m flowprep.llm JOB DATA_DIR [options]``."""

from flowprep.cli import main
from flowprep.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
