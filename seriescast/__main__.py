from seriescast.cli import main

main()
