"""Entry point for ``python -m calmroads`` and ``spark-submit``."""

from calmroads.cli import main

main()
