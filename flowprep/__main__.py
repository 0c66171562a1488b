"""Entry point for ``python -m flowprep`` and ``spark-submit``."""

from flowprep.cli import main

if __name__ == "__main__":
    main()
