from zonepress.cli import main

raise SystemExit(main())
