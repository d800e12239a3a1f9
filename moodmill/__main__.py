from moodmill.cli import main

main()
