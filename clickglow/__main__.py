"""Entry point for ``python -m clickglow`` and ``spark-submit``."""

from clickglow.cli import main

main()
