"""Entry point for ``python -m seriescast.llm``."""

from seriescast.llm.cli import main

main()
