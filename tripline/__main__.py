"""Entry point for `python -m tripline` and spark-submit."""

from tripline.cli import main

if __name__ == "__main__":
    main()
