"""Entry point for `python -m scorebox` and for `spark-submit`."""

import sys

from scorebox.cli import main

if __name__ == "__main__":
    sys.exit(main())
