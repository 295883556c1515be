from threadpulse.cli import main

main()
