import sys

from personflow.cli import main

sys.exit(main())
