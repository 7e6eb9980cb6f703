from coopaudit.cli import main

main()
