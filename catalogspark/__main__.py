from catalogspark.cli import main

raise SystemExit(main())
