from quoteloom.cli import main

main()
