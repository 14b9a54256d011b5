"""CLI entry point for ``python -m tripflow`` and ``spark-submit``."""

from tripflow.cli import main

if __name__ == "__main__":
    main()
