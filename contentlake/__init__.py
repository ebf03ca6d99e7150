"""contentlake: Spark jobs for a content catalog.

Articles ("topics") are filed under series ("subjects") and carry tags; visitors read
them and administrators edit them. Every job here takes whole tables or streams of
requests and answers them in one Spark plan:

* ``sources``    -- declared schemas, table loading, change-log ingest, snapshots
* ``functions``  -- column expressions (tag lists, cookies, search patterns, ids)
* ``operators``  -- catalog views, listings and paging, bulk changes, content
                    blocks, view/redemption/session analytics
* ``streaming``  -- Structured Streaming versions of the event jobs
* ``plans``      -- end-to-end jobs that read a folder of tables
"""

PAGE_SIZE = 30
BLOCK_TTL_SECONDS = 1200
SESSION_TTL_SECONDS = 1200
SITE_TIME_ZONE = "Asia/Shanghai"
SESSION_COOKIE = "site_session"
