from curbflow.cli import main

main()
