"""CLI entry point. Run `python -m tallyard`, or pass this file to spark-submit."""

from tallyard.cli import main

if __name__ == "__main__":
    main()
