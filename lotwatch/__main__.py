"""Entry point for ``python -m lotwatch`` and for ``spark-submit``."""

from lotwatch.cli import main

if __name__ == "__main__":
    main()
