"""Entry point for ``python -m tallyfall``, also usable as a ``spark-submit`` script."""

from tallyfall.cli import main

raise SystemExit(main())
