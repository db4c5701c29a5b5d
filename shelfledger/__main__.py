from shelfledger.cli import main

raise SystemExit(main())
