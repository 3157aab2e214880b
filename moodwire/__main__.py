"""CLI entry point. Run `python -m moodwire`, or pass this file to `spark-submit`."""

from moodwire.cli import main

if __name__ == "__main__":
    main()
