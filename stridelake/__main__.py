"""CLI entry point for `python -m stridelake` and `spark-submit`."""

from stridelake.cli import main

if __name__ == "__main__":
    main()
