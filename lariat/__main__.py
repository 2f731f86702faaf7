"""CLI entry point."""

from lariat.cli import main

if __name__ == "__main__":
    main()
