"""Command-line entry point: run ``python -m cohortwise --help``, or pass this file to ``spark-submit``."""

from cohortwise.cli import main

if __name__ == "__main__":
    main()
