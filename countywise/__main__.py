from countywise.cli import main

main()
