"""Entry point for ``python -m landfall``."""

import sys

from landfall.cli import main

sys.exit(main())
