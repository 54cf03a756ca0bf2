"""Entry point for `python -m taxaloom` and `spark-submit`."""

import sys

from taxaloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
