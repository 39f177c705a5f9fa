from gridclim.cli import main

raise SystemExit(main())
