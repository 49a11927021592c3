from quotemill.cli import main
from quotemill.jobs import jobs_in
from quotemill.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
