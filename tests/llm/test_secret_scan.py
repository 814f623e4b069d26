import random
import re
import string

from pyspark.sql import functions as F

from ridgeline.llm.secret_scan import known_spans, scan_secrets

# All credentials below are random strings made up for these tests.
PLAIN = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
         (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]


def plain(text):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, ok) in enumerate(PLAIN)
                  for m in re.finditer(pattern, text, re.A | (re.I if kind == 0 else 0)) if ok(m))


def random_text(rng):
    pieces = ["password", "PASSWD", "api_key", "ApiKey", "toKen", "to\u212aen", "\u017fecret", '"', "'", " ", ":", "=", "AKIA", "é", "𝒳", "\n",
              "words", "0123456789abcdef" * 2, "deadbeef"]
    return "".join(rng.choice(pieces) if rng.random() < 0.8 else "".join(rng.choices("ABC012def.", k=rng.randrange(18)))
                   for _ in range(40))


def test_known_formats_equal_plain_patterns():
    rng = random.Random(0)
    for _ in range(3000):
        text = random_text(rng)
        assert sorted(known_spans(text)) == plain(text)


def test_random_strings_are_added_and_words_are_not(spark):
    rng = random.Random(1)
    token = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    words = ["the", "processing", "getUserAccountSettings2", "internal_configuration_value_1", "notwithstanding", "of"]
    rows = [(i, " ".join(rng.choices(words, k=60)) + f" token={token(30)} key") for i in range(300)]
    hidden = [token(40) for _ in range(30)]
    rows += [(1000 + i, f"some words, {h} then more words") for i, h in enumerate(hidden)]
    rows += [(None, None), (2000, ""), (2001, "=" * 40 + "-" * 40), (2002, "plain words " * 20_000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("spans", F.lit(1)).withColumn("kind", F.lit("x"))
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(df).collect()}
    assert len(found) == len(rows)
    for i in range(300):
        assert [s for s in found[i] if s[1] < 3] == plain(rows[i][1]) and len(found[i]) == 1
    assert sum(found[1000 + i] == [(12, 3, 52)] for i in range(30)) >= 28
    assert found[None] == found[2000] == found[2001] == found[2002] == []


def test_secrets_of_letters_only_are_found(spark):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices(string.ascii_letters, k=n))
    every_letter = "jackdaws love my big sphinx of quartz up in kyiv egypt hungary norway round xylophone zebra texas cup"
    words = ["internationalization", "counterrevolutionaries", "incomprehensibilities", "state-of-the-art-machine",
             *every_letter.split(), *every_letter.title().split()]
    rows = [(i, " ".join(rng.choices(words, k=60)) + f" token={letters(30)} key") for i in range(300)]
    rows += [(1000 + i, f"some words, {letters(20)} then more words") for i in range(30)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(found[i] == plain(rows[i][1]) for i in range(300))
    assert sum(found[1000 + i] == [(12, 3, 32)] for i in range(30)) >= 28


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


# Names written by hand, as they occur in code, settings, file systems and prose.
ORDINARY = """https_proxy_request_buffering /usr/share/doc/python3/examples backup-2024-11-03-full-database AbstractSingletonProxyFactoryBean
    550e8400-e29b-41d4-a716-446655440000 state-of-the-art-machine internationalization counterrevolutionaries nginx_worker_connections_2048
    org/springframework/web/servlet Donaudampfschifffahrtsgesellschaft TENSORFLOW_ENABLE_ONEDNN_OPTS kubernetes-dashboard-certs
    getElementsByClassName addEventListenerOptions requestAnimationFrame XMLHttpRequestEventTarget InvalidArgumentException
    java/util/concurrent/ThreadPoolExecutor spark_sql_shuffle_partitions SPARK_EXECUTOR_MEMORY_OVERHEAD max_allowed_packet_size
    /var/lib/postgresql/data/base /etc/systemd/system/multi-user /home/ubuntu/projects/website readme-translations-german
    docker-compose-production vacuum_cost_page_dirty_limit innodb_buffer_pool_instances net/ipv4/tcp_keepalive_time
    responsibilities-and-duties mother-in-law-apartment self-fulfilling-prophecy uncharacteristically electroencephalogram
    incomprehensibilities misinterpretations-of-law otorhinolaryngologist Rechtsschutzversicherung Geschwindigkeitsbegrenzung
    anticonstitutionnellement desoxirribonucleico electrodomesticos-baratos desafortunadamente 2026-03-14/measurements
    report_2025-12-31_final_version IMG_20240817_142530_edited photo-album-summer-holiday quarterly_results_2023_q4
    user_profile_picture_url is_authenticated_and_active calculate_monthly_average test_that_empty_input_fails
    UserRegistrationController ShoppingCartItemRepository PaymentGatewayTimeoutError convertFahrenheitToCelsius
    removeDuplicateWhitespace maximumNumberOfRetries numberOfOpenConnections defaultTextAlignment LinearLayoutManager
    NotificationCompatBuilder ViewModelProviderFactory UITableViewDelegate applicationDidFinishLaunching NSMutableAttributedString
    std_vector_bool_reference pthread_mutex_unlock_all unsigned-long-long-int sizeof_struct_sockaddr boost/asio/ip/address
    include/linux/spinlock_types drivers/net/ethernet/intel arch/x86/kernel/setup CONFIG_DEBUG_INFO_REDUCED CMAKE_INSTALL_PREFIX_PATH
    LD_LIBRARY_PATH_BACKUP PYTHONDONTWRITEBYTECODE GIT_AUTHOR_NAME_OVERRIDE aws_default_region_name azure-resource-group-west
    text-decoration-color background-position-x grid-template-columns border-bottom-left-radius justify-content-center
    data-toggle-navigation-menu content-security-policy access-control-allow-origin strict-transport-security
    application/vnd/openxmlformats multipart/form-data-encoded image/svg+xml+compressed america/argentina/buenos_aires
    world-championship-2022 university-of-california north-rhine-westphalia stratford-upon-avon-station
    chapter-12-section-4-page-7 invoice-2024-000123-copy release-notes-version-10 python-package-index-mirror
    left-pad-string-utility react-router-dom-examples webpack-bundle-analyzer eslint-plugin-import-order""".split()


def test_error_rates_on_names_and_keys(spark, sf001):
    """At most 2 of over 100 ordinary names are reported, and at most 3 in 100 random keys missed."""
    rng = random.Random(5)
    key = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    assert len(ORDINARY) >= 100 and all(len(name) >= 16 for name in ORDINARY)
    rows = []
    rows += [(1000 + i, f"see {name} for more") for i, name in enumerate(ORDINARY)]
    rows += [(5000 + i, f"see {key(16 + i % 25)} for more") for i in range(400)]
    probes = spark.createDataFrame(rows, "doc_id bigint, text string")
    corpus = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("-1 - doc_id as doc_id", "text")
    found = {r.doc_id: len(r.spans) for r in scan_secrets(corpus.union(probes)).where("doc_id > 0").collect()}
    reported = [name for i, name in enumerate(ORDINARY) if found[1000 + i]]
    assert len(reported) <= 2, reported
    assert sum(found[5000 + i] == 0 for i in range(400)) <= 12


def test_what_is_left_beside_a_known_secret_is_judged(spark):
    rng = random.Random(8)
    rows = [(i, f"ordinary words token={''.join(rng.choices(string.ascii_letters + string.digits, k=30))}") for i in range(300)]
    rows.append((900, "AKIA" + "QWERTYUIOP12" + "x9Kf3mZq7Lw2Rt8Yb5Nc"))
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[900] == [(0, 1, 16), (16, 3, 36)]
