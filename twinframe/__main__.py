from twinframe.cli import main

main()
