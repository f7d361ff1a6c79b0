from twinframe import cli
from twinframe.llm import jobs

cli.main(known=cli.discover_jobs(jobs))
