"""CLI entry point. Run with ``python -m litdex`` or pass this file to ``spark-submit``."""

import sys

from litdex.cli import main

sys.exit(main())
