"""Entry point for ``python -m seriescast`` and for ``spark-submit``."""

from seriescast.cli import main

main()
