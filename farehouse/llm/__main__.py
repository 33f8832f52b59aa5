"""Entry point for corpus jobs. List them with ``python -m farehouse.llm --help``."""

import sys

from farehouse import llm
from farehouse.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=[llm]))
