from tenderlake.cli import main

main()
