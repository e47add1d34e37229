"""Entry point for ``python -m citelapse`` and for ``spark-submit``."""

from citelapse.cli import main

if __name__ == "__main__":
    main()
