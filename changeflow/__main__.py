"""The entry point for ``python -m changeflow`` and for ``spark-submit``."""

from changeflow.cli import main

if __name__ == "__main__":
    main()
