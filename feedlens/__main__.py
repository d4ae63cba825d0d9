"""CLI entry point for ``python -m feedlens`` and ``spark-submit``."""

import sys

from feedlens.cli import main

sys.exit(main())
