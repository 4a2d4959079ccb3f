"""``python -m rowsmith``: run one job (see ``rowsmith.cli``)."""

import sys

from rowsmith.cli import main

sys.exit(main())
