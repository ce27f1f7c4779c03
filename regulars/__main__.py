"""Entry point for `python -m regulars` and for spark-submit."""

from regulars.cli import main

main()
