"""Entry point of `python -m deedmart`."""

import sys

from deedmart.cli import main

sys.exit(main())
