"""CLI entry point: `python -m orderloom --help`."""

from orderloom.cli import main

if __name__ == "__main__":
    main()
