import sys

from leadlens.cli import main

sys.exit(main())
