from gapwright.llm.cli import main

main()
