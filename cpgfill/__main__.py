from cpgfill.cli import main

main()
