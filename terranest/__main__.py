"""Entry point for ``python -m terranest``, also usable as the ``spark-submit`` application file."""

from terranest.cli import main

if __name__ == "__main__":
    main()
