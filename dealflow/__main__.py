from dealflow.cli import main

raise SystemExit(main())
