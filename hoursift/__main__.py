"""Entry point for ``python -m hoursift`` and ``spark-submit``."""

from hoursift.cli import main

if __name__ == "__main__":
    main()
