"""Small hand-computed cases for the traps of each domain."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from opsledger.functions import with_geodesic_distance
from opsledger.operators import points_in_polygons
from opsledger.plans.cars import jobs as cars
from opsledger.plans.delivery import jobs as delivery
from opsledger.plans.payroll import jobs as payroll, staff
from opsledger.plans.venues import jobs as venues
from opsledger.sources import SCHEMAS, TableStore

AS_OF = dt.date(2023, 10, 20)


def _employees(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["employees"])


def test_rate_changes_step_by_step(spark):
    emp = _employees(spark, [("a", "A", None, 1000), ("b", "B", None, 1000), ("c", "C", None, 1000),
                             ("d", "D", None, 1000), ("e", "E", None, 600), ("f", "F", None, None)])
    changes = spark.createDataFrame(
        [(0, "a", -100), (1, "b", 50), (2, "c", -50), (3, "d", 3), (4, "e", -50), (5, "e", 10),
         (6, "f", 10), (7, "zz", 5)], "pos long, employee_id string, rate_change int")
    got = {r.id: r.rate for r in payroll.apply_rate_changes(emp, changes).collect()}
    assert got == {"a": 500, "b": 1500, "c": 500, "d": 1030, "e": 550, "f": None}
    history = payroll.rate_history(emp, changes, AS_OF)
    hist = history.where(F.col("employee_id") == "e").orderBy("history_id").collect()
    assert [(r.rate, r.from_date) for r in hist] == [(600, dt.date(2020, 12, 26)), (500, AS_OF), (550, AS_OF)]
    nulls = history.where(F.col("employee_id") == "f").orderBy("history_id").collect()
    assert [r.rate for r in nulls] == [None, None]
    part = changes.select("pos", "employee_id", F.lit("2.5").cast("decimal(4,1)").alias("rate_change")).where("employee_id = 'a'")
    assert payroll.apply_rate_changes(emp, part).where("id = 'a'").first().rate == 1025


def test_rate_changes_publish_table_and_history(spark, scratch):
    store = TableStore(spark, f"{scratch}/rates")
    with store.change() as change:
        change.append("employees", _employees(spark, [("a", "A", None, 1000)]))
    changes = spark.createDataFrame([(0, "a", 10), (1, "a", 10)], "pos long, employee_id string, rate_change int")
    assert staff.change_rates(store, changes, AS_OF).first().rate == 1210
    assert store.read("employee_rate_history").count() == 3
    assert staff.raise_rates(store, AS_OF, 10).first().new_rate == 1331
    assert [r.rate for r in store.read("employee_rate_history").orderBy("entry").collect()] == [1000, 1100, 1210, 1331]


def test_events_of_an_empty_log(spark, scratch):
    from opsledger.plans.delivery import run
    from opsledger.sources.tables import SCHEMAS as RAW
    spark.createDataFrame([], RAW["user_logs"]).write.parquet(f"{scratch}/user_logs.parquet")
    assert run.delivery_visitor_events(spark, scratch).count() == 0


def test_scale_and_index_rates(spark):
    assert payroll.scale_rates(_employees(spark, [("a", "A", None, 550)]), 1).first().scaled_rate == 556
    emp = _employees(spark, [("a", "A", None, 1000), ("b", "B", None, 2000), ("c", "C", None, 3000)])
    got = {r.id: r.new_rate for r in payroll.index_rates(emp, 2).collect()}
    assert got == {"a": 1040, "b": 2040, "c": 3060}


def test_close_projects_bonus(spark):
    projects = spark.createDataFrame(
        [("p1", True, 100), ("p2", True, 200), ("p3", True, 91), ("p4", True, 90), ("p5", False, 500)],
        SCHEMAS["projects"])
    logs = []
    for i, pid in enumerate(["p1", "p2", "p3", "p4", "p5"]):
        logs.append((10 * i + 1, "w1", pid, dt.date(2023, 9, 1), 45, False, True,
                     dt.datetime(2023, 9, 1, 20)))
        logs.append((10 * i + 2, "w2", pid, dt.date(2023, 9, 2), 45, False, True,
                     dt.datetime(2023, 9, 2, 20)))
    logs = spark.createDataFrame(logs, SCHEMAS["work_logs"])
    requests = spark.createDataFrame([(i, p) for i, p in enumerate(["p1", "p2", "p3", "p4", "p5", "p1"])],
                                     "pos long, project_id string")
    outcomes, snapshot, bonus = payroll.close_projects(projects, logs, requests, AS_OF)
    got = sorted((r.project_id, r.outcome, r.bonus_hours, r.bonus_logs) for r in outcomes.collect())
    assert got == [("p1", "closed", 4, 2), ("p1", "rejected", None, 0), ("p2", "closed", 16, 2),
                   ("p3", "closed", 0, 2), ("p4", "closed", None, 0), ("p5", "rejected", None, 0)]
    assert bonus.count() == 6
    assert {r.id for r in bonus.collect()} == {43, 44, 45, 46, 47, 48}
    assert not any(r.is_active for r in snapshot.collect())


def test_log_work_review_flags(spark):
    projects = spark.createDataFrame([("p", True, None), ("closed", False, None)], SCHEMAS["projects"])
    entries = spark.createDataFrame(
        [(1, "e", "p", dt.date(2023, 10, 12), 8), (2, "e", "p", dt.date(2023, 10, 13), 8),
         (3, "e", "p", dt.date(2023, 10, 21), 8), (4, "e", "p", dt.date(2023, 10, 1), 17),
         (5, "e", "p", dt.date(2023, 10, 1), 25), (6, "e", "closed", dt.date(2023, 10, 1), 5),
         (7, "e", "unknown", dt.date(2023, 10, 1), 5)],
        "id long, employee_id string, project_id string, work_date date, work_hours int")
    got = {r.id: (r.accepted, r.reason, r.required_review)
           for r in payroll.log_work(entries, projects, AS_OF).collect()}
    assert got == {1: (True, None, False), 2: (True, None, True), 3: (True, None, True),
                   4: (True, None, True), 5: (False, "invalid_hours", None),
                   6: (False, "project_closed", None), 7: (True, None, False)}


def test_salary_overtime(spark):
    emp = _employees(spark, [("a", "A", None, 1000), ("b", "B", None, 1000)])
    rows = [(i, "a", "p", dt.date(2023, 10, 2), 16, False, False, dt.datetime(2023, 10, 2, 20))
            for i in range(10)]
    rows += [(100 + i, "b", "p", dt.date(2023, 10, 3), 17, False, False, dt.datetime(2023, 10, 3, 20))
             for i in range(10)]
    logs = spark.createDataFrame(rows, SCHEMAS["work_logs"])
    got = {r.id: (r.worked_hours, r.salary)
           for r in payroll.salary(logs, emp, dt.date(2023, 10, 1), dt.date(2023, 11, 1)).collect()}
    assert got == {"a": (160, 160000), "b": (170, 182500)}


def _raw_cars(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["car_sales_raw"])


def test_car_parsing_and_titles(spark):
    raw = _raw_cars(spark, [
        (1, "Tesla Model X, red", None, Decimal("90.00"), dt.date(2022, 1, 5), "Dr. Ann Lee MD",
         "+1-555", 10, "USA"),
        (2, "Tesla Model X, red", None, Decimal("90.00"), dt.date(2022, 3, 5), "Prof. Bo Li",
         "+44 1", 0, "USA"),
        (3, "Broken", None, Decimal("1.00"), dt.date(2022, 3, 5), "X Y", "1", 0, None)])
    good = cars.good_rows(raw)
    assert [(r.brand, r.model) for r in cars.models(good).collect()] == [("Tesla", "Model X")]
    assert [r.color for r in cars.colors(good).collect()] == ["red"]
    people = {(r.first_name, r.last_name) for r in cars.customers(raw).collect()}
    assert people == {("Ann", "Lee"), ("Prof.", "Bo"), ("X", "Y")}
    fact = cars.fact_from_raw(raw)
    country = cars.countries(raw)
    ranges = cars.origin_price_range(country, cars.brands(good, country), fact).collect()
    assert [(r.brand_origin, r.price_max, r.price_min) for r in ranges] == \
        [("USA", Decimal("100.00"), Decimal("90.00"))]
    months = sorted(cars.monthly_price(fact, 2022).collect(), key=lambda r: (r.month is None, r.month))
    assert [(r.month, r.price_avg) for r in months] == [(1, Decimal("90.00")), (3, Decimal("90.00")),
                                                        (None, None)]
    assert [r.id for r in cars.reconcile(raw, fact, cars.brands(good, country)).collect()] == [3]


def test_yoy_skips_excluded_year(spark):
    rest = spark.createDataFrame([("v", "bar", 0.0, 0.0, None)],
                                 "name string, restaurant_type string, latitude double, longitude double, menu string")
    sales = spark.createDataFrame(
        [("v", dt.date(2020, 5, 1), Decimal("100.00")), ("v", dt.date(2022, 5, 1), Decimal("110.00")),
         ("v", dt.date(2023, 5, 1), Decimal("120.00"))], "venue_name string, date date, avg_check decimal(6,2)")
    got = sorted((r.year, r.previous_avg_check, r.change_pct)
                 for r in venues.yoy_check(rest, venues.yearly_checks(sales), 2023).collect())
    assert got == [(2020, None, None), (2022, Decimal("100.00"), Decimal("10.000000"))]


def test_priciest_dish_text_and_numeric(spark):
    menu = '{"Пицца": {"A": 950, "B": 1050, "C": 480.5}, "Напитки": {"D": 9999}}'
    rest = spark.createDataFrame([("v", "pizzeria", 0.0, 0.0, menu)],
                                 "name string, restaurant_type string, latitude double, longitude double, menu string")
    assert venues.priciest_dish(rest).first().price == "950"
    assert venues.priciest_dish(rest, numeric=True).first().price == Decimal("1050.00")
    assert venues.largest_menu(rest).first().pizza_count == 3


def test_geodesic_one_degree_on_equator(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = with_geodesic_distance(df, "a", "b", "c", "d").first().distance_m
    assert round(d, 2) == 111319.49


def test_containment_excludes_edges_and_holes(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    hole = [(1.0, 1.0), (3.0, 1.0), (3.0, 3.0), (1.0, 3.0)]
    polys = spark.createDataFrame([("p", [square, hole])],
                                  "polygon_id string, rings array<array<struct<lon: double, lat: double>>>")
    pts = spark.createDataFrame([("edge", 0.0, 2.0), ("hole", 2.0, 2.0), ("in", 0.5, 0.5),
                                 ("corner", 4.0, 4.0), ("out", 5.0, 5.0)],
                                "name string, lat double, lon double")
    got = {r.name for r in points_in_polygons(pts, polys, "lat", "lon", cell_deg=1.0).collect()}
    assert got == {"in"}


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["delivery_orders"])


def test_unpaid_forms_differ(spark):
    orders = _orders(spark, [(1, dt.datetime(2023, 1, 1), "u", "Mobile", 1, Decimal("1"), None, Decimal("1"))])
    statuses = spark.createDataFrame([(1, 1, dt.datetime(2023, 1, 1, 1)), (1, 3, dt.datetime(2023, 1, 1, 2))],
                                     SCHEMAS["order_statuses"])
    assert delivery.unpaid_orders(orders, statuses, 1).first().unpaid == 2
    assert delivery.unpaid_orders_tuned(orders, statuses, 1).first().unpaid == 0


def test_above_average_by_name_and_by_item(spark):
    lines = spark.createDataFrame([(1, 1, Decimal(10)), (2, 2, Decimal(10)), (3, 3, Decimal(1))],
                                  SCHEMAS["order_lines"])
    dishes = spark.createDataFrame([(1, "A", "r", 0, 0, 0, []), (2, "A", "r", 0, 0, 0, []),
                                    (3, "B", "r", 0, 0, 0, [])], SCHEMAS["dishes"])
    assert [(r.name, r.orders_quantity) for r in delivery.above_average_dishes(lines, dishes).collect()] \
        == [("A", Decimal(20))]
    assert sorted((r.object_id, r.orders_quantity)
                  for r in delivery.above_average_dishes_tuned(lines, dishes).collect()) \
        == [(1, Decimal(10)), (2, Decimal(10))]


def test_migrate_users_rejects_bad_rows(spark):
    # made-up users for the test
    users = spark.createDataFrame([
        (" 0A1B2C3D-0000-4000-8000-000000000001 ", "A", "X", 1, None, " 2000-02-29"),
        ("0a1b2c3d-0000-4000-8000-000000000002", "B", "Y", 1, None, "2001-02-29"),
        ("not-a-uuid", "C", "Z", 1, None, None),
        ("0a1b2c3d-0000-4000-8000-000000000004", "D", "W", 1, None, None)], SCHEMAS["delivery_users"])
    typed, rejected = delivery.migrate_users(users)
    assert sorted((r.user_id, r.birth_date) for r in typed.collect()) == [
        ("0a1b2c3d-0000-4000-8000-000000000001", dt.date(2000, 2, 29)),
        ("0a1b2c3d-0000-4000-8000-000000000004", None)]
    assert sorted(r.reason for r in rejected.collect()) == ["invalid_birth_date", "invalid_user_id"]
    window = delivery.birthday_anniversary_window(typed, 1, dt.date(2023, 2, 27), 3).collect()
    assert [(r.user_id[-1], r.day_offset) for r in window] == [("1", 1)]


def test_sessions_split_on_gaps_and_keep_ties(spark):
    t0 = dt.datetime(2023, 3, 1, 23, 50)
    rows = [(1, "v", None, "open_app", t0, t0.date()),
            (2, "v", None, "checkout", t0 + dt.timedelta(minutes=30), t0.date()),
            (3, "v", None, "search", t0 + dt.timedelta(minutes=30), t0.date()),
            (4, "v", None, "search", t0 + dt.timedelta(minutes=61), t0.date()),
            (4, "v", None, "search", t0 + dt.timedelta(minutes=61), t0.date()),
            (5, "w", None, "search", t0, t0.date())]
    logs = spark.createDataFrame(rows, SCHEMAS["user_logs"])
    got = sorted((r.visitor_uuid, r.session_start, r.events, r.checkout)
                 for r in delivery.visitor_sessions(logs).collect())
    assert got == [("v", t0, 3, True), ("v", t0 + dt.timedelta(minutes=61), 1, False), ("w", t0, 1, False)]


def test_named_options(spark):
    emp = _employees(spark, [("e", "E", None, 500)])
    changes = spark.createDataFrame([(0, "e", -10), (1, "e", 20)], "pos long, employee_id string, rate_change int")
    every = payroll.rate_history(emp, changes, AS_OF).orderBy("history_id").collect()
    assert [r.rate for r in every] == [500, 500, 600]
    changed = payroll.rate_history(emp, changes, AS_OF, changed_only=True).orderBy("history_id").collect()
    assert [r.rate for r in changed] == [500, 600]
    projects = spark.createDataFrame([("p", True, None)], SCHEMAS["projects"])
    entries = spark.createDataFrame(
        [(1, "e", "p", dt.date(2023, 10, 21), 8), (2, "e", "p", dt.date(2023, 10, 1), 8),
         (3, "e", "p", dt.date(2023, 10, 15), 8)],
        "id long, employee_id string, project_id string, work_date date, work_hours int")
    got = {r.id: r.required_review for r in payroll.log_work(entries, projects, AS_OF, flag_stale=True).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_top_by_type_in_declaration_order(spark):
    rest = spark.createDataFrame([(n, t, 0.0, 0.0, None) for n, t in
                                  [("b1", "bar"), ("c1", "coffee_shop"), ("p1", "pizzeria"), ("r1", "restaurant")]],
                                 "name string, restaurant_type string, latitude double, longitude double, menu string")
    sales = spark.createDataFrame([("b1", dt.date(2020, 1, 1), Decimal("1.00"))],
                                  "venue_name string, date date, avg_check decimal(6,2)")
    assert [r.restaurant_type for r in venues.top_by_type(rest, sales).collect()] == \
        ["coffee_shop", "restaurant", "bar", "pizzeria"]


def test_manager_spells_end_at_foreign_reports(spark):
    day = lambda d: dt.date(2023, 1, d)
    rows = [("A", "1", "Ann", day(1)), ("A", "1", None, day(4)), ("A", "2", "Bo", day(6)), ("A", "1", "Ann", day(9)),
            ("B", "1", None, day(3)), ("B", "1", None, day(3)), ("B", "1", None, day(9)), ("A", None, "Cy", day(2))]
    reports = spark.createDataFrame(rows, "cafe_name string, manager_phone string, manager string, report_date date")
    got = sorted(tuple(r) for r in venues.manager_overlap(reports).collect())
    assert got == [("1", "Ann", "A", "B", day(3), day(4)), ("1", "Ann", "A", "B", day(9), day(9))]


def test_lines_take_the_latest_valid_price(spark):
    at = lambda m, d: dt.datetime(2023, m, d)
    orders = spark.createDataFrame([(1, at(3, 5)), (2, at(3, 20)), (3, at(1, 1))], "order_id long, order_dt timestamp_ntz")
    lines = spark.createDataFrame([(1, 7, 2), (1, 7, 2), (2, 7, 1), (3, 7, 5), (9, 7, 1)], "order_id long, item long, count int")
    prices = [(Decimal("10.00"), at(2, 1), None), (Decimal("12.50"), at(3, 10), at(3, 20)), (None, at(3, 15), None)]
    dishes = spark.createDataFrame([(7, "r", prices)], "object_id long, rest_id string, prices array<struct<price:decimal(14,2),"
                                   "date_begin:timestamp_ntz,date_end:timestamp_ntz>>")
    got = {r["month"]: tuple(r)[2:] for r in delivery.restaurant_revenue(orders, lines, dishes).collect()}
    assert got == {dt.date(2023, 3, 1): (5, Decimal("52.50"), 0), dt.date(2023, 1, 1): (5, 0, 1)}


def test_closest_pair_compares_every_point(spark):
    rows = [("a", "bar", 55.6, 37.4), ("a", "bar", 55.8, 37.6), ("b", "bar", 55.80005, 37.6), ("c", "bar", 55.61, 37.4)]
    pair = venues.closest_pair(spark.createDataFrame(rows, "name string, restaurant_type string, latitude double, longitude double")).first()
    assert (pair.name1, pair.name2) == ("a", "b") and 5 < pair.distance_m < 6


def test_validation_quarantines_rows_with_their_rule(spark, scratch):
    good = {"auto": "Lada Vesta, red", "gasoline_consumption": 7, "price": 10, "date": AS_OF, "person": "A B", "phone": "1", "discount": 0,
            "brand_origin": "Russia"}
    raw = spark.createDataFrame([(1, "Lada Vesta, red", 0), (1, "Lada Vesta, red", 0), (2, "Lada", 0), (3, "Lada Vesta, red", 0),
                                 (3, "Lada Vesta, blue", 200)], "id long, auto string, discount int")
    raw = raw.select("*", *[F.lit(v).alias(c) for c, v in good.items() if c not in raw.columns])
    store = TableStore(spark, scratch)
    report = {tuple(r) for r in cars.raw_validation(store, raw).collect()}
    assert report == {(2, "auto_unparsed"), (3, "discount_range"), (3, "id_conflict")}
    kept = {(r.id, r.auto, r.rule) for r in store.read("quarantine").collect()}
    assert kept == {(2, "Lada", "auto_unparsed"), (3, "Lada Vesta, blue", "discount_range"),
                    (3, "Lada Vesta, red", "id_conflict"), (3, "Lada Vesta, blue", "id_conflict")}
