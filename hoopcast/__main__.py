"""CLI entry point. Run ``python -m hoopcast``, or pass this file to ``spark-submit``."""

from hoopcast.cli import main

if __name__ == "__main__":
    main()
