"""Entry point for ``python -m threadmood`` and ``spark-submit``."""

from threadmood.cli import main

if __name__ == "__main__":
    main()
