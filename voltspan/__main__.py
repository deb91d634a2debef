from voltspan.cli import main

main()
