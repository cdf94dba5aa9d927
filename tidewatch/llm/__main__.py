from tidewatch.llm.cli import main

main()
