from channelhouse.cli import main

raise SystemExit(main())
