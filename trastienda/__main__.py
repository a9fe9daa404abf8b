"""CLI entry point. Run `python -m trastienda` or pass this file to spark-submit."""

from trastienda.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
