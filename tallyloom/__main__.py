from tallyloom.cli import main

raise SystemExit(main())
