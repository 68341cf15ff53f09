"""Site specifics: where pages live and how the board marks its data."""

from __future__ import annotations

from dataclasses import dataclass, field

# data-automation marker values the board puts on detail-page fields, by output column.
DETAIL_MARKERS = {
    "title": "job-detail-title",
    "company": "advertiser-name",
    "location": "job-detail-location",
    "work_type": "job-detail-work-type",
    "classifications": "job-detail-classifications",
}

# The ad body marker, which only counts on a div element.
BODY_MARKER = "jobAdDetails"
BODY_TAG = "div"


@dataclass(frozen=True)
class Site:
    """Everything that ties the jobs to one job board.

    base_url: scheme and host, without a trailing slash.
    state_variable: the global the search page assigns its state object to.
    search_key_prefix: ROOT_QUERY keys holding search results start with this.
    detail_path: path segment in front of the job id on detail pages.
    board_name: the constant written to the tracker's Source column.
    local_offset: offset used for run stamps, as the sheet's owner reads them.
    """

    base_url: str = "https://jobs.example.com"
    state_variable: str = "JOB_APOLLO_DATA"
    search_key_prefix: str = "jobSearchV7("
    detail_path: str = "/id/job/"
    board_name: str = "Job Board"
    local_offset: str = "+07:00"
    detail_markers: dict = field(default_factory=lambda: dict(DETAIL_MARKERS))
    body_marker: str = BODY_MARKER
    body_tag: str = BODY_TAG

    @property
    def state_marker(self) -> str:
        return f"window.{self.state_variable} = "

    @property
    def detail_prefix(self) -> str:
        return self.base_url + self.detail_path


DEFAULT_SITE = Site()
