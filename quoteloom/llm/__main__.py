from quoteloom.catalog import get_area_jobs
from quoteloom.cli import main

main(jobs=get_area_jobs("llm"))
