"""CLI entry point for `python -m nichescope` and `spark-submit`."""

from nichescope.cli import main

main()
