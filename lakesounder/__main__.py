from lakesounder.cli import main

main()
