"""``python -m guichet <command> ...``; see ``guichet.cli``."""

import sys

from guichet.cli import main

sys.exit(main())
