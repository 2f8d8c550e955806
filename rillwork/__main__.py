"""Entry point for ``python -m rillwork``."""

import sys

from rillwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
