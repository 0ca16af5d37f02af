import sys

from kg_audit.cli import main

sys.exit(main())
