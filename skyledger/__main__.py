"""Entry point for ``python -m skyledger``."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
