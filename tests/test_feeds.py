"""Feed and listing jobs agree with their SQL statements of the answer."""

import pytest

from tasklane.plans import feeds, lookups

from conftest import assert_same_rows, data_root

JOBS = [
    (feeds.open_task_feed, feeds.OPEN_TASK_FEED_SQL),
    (feeds.college_feed_first_pages, feeds.COLLEGE_FEED_FIRST_PAGES_SQL),
    (feeds.feed_pages_all, feeds.FEED_PAGES_ALL_SQL),
    (feeds.feed_page_metadata, feeds.FEED_PAGE_METADATA_SQL),
    (feeds.category_feed, feeds.CATEGORY_FEED_SQL),
    (feeds.category_first_pages, feeds.CATEGORY_FIRST_PAGES_SQL),
    (feeds.tasks_by_poster, feeds.TASKS_BY_POSTER_SQL),
    (feeds.tasks_by_worker, feeds.TASKS_BY_WORKER_SQL),
    (lookups.college_directory, lookups.COLLEGE_DIRECTORY_SQL),
    (lookups.search_colleges, lookups.SEARCH_COLLEGES_SQL),
    (lookups.search_users, lookups.SEARCH_USERS_SQL),
    (lookups.task_owners, lookups.TASK_OWNERS_SQL),
    (lookups.user_profiles, lookups.USER_PROFILES_SQL),
    (lookups.device_tokens, lookups.DEVICE_TOKENS_SQL),
    (lookups.task_requesters, lookups.TASK_REQUESTERS_SQL),
    (lookups.task_details, lookups.TASK_DETAILS_SQL),
    (lookups.checkout_summaries, lookups.CHECKOUT_SUMMARIES_SQL),
    (lookups.payable_requests, lookups.PAYABLE_REQUESTS_SQL),
    (lookups.has_approved_request, lookups.HAS_APPROVED_REQUEST_SQL),
    (lookups.authorize_commands, lookups.AUTHORIZE_COMMANDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)
